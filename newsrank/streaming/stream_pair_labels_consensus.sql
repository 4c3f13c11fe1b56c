-- The consensus kept by the stream equals the consensus over all judgements.
SELECT * FROM editor_label_consensus
