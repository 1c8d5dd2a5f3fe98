SELECT * FROM ${visit_changes} WHERE abs(score_change) > 40
