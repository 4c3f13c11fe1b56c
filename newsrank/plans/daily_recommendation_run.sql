-- The run returns the recommendation deliverable of its date.
SELECT * FROM recommendation_deliverable
