SELECT metric, entry, total, lng, lat FROM counters
