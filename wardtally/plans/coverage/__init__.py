"""Insurance coverage analyses, overall and by payer."""
