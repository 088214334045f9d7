"""Hospital billing, payer coverage and patient out-of-pocket costs."""
