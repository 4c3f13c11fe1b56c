-- Distinct normalised client names among the pairs.
SELECT DISTINCT client_name FROM categorized_pairs
