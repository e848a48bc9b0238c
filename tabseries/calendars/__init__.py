"""Holiday calendar lookup tables and the join that adds holiday flags."""
