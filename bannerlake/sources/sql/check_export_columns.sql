SELECT * FROM export_verdicts
