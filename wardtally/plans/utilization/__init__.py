"""Hospital utilization: patients, visit reasons, stays and care pathways."""
