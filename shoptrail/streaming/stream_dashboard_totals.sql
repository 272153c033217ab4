SELECT metric, entry, total FROM topic_totals
