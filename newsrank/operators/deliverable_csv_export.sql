-- The categorisation deliverable, as read back from its CSV export.
SELECT * FROM categorization_deliverable
