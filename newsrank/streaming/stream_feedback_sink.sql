-- The landed stream equals the cleaned feedback.
SELECT * FROM clean_feedback
