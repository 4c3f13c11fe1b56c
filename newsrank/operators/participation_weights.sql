-- Weight of each participation label in the score.
SELECT * FROM (VALUES ('Cliente', 2.0), ('Sector', 1.0)) AS t(participation, participation_weight)
