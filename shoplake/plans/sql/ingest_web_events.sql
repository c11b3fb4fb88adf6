-- Clean, typed, deduplicated events.
SELECT * FROM events_clean
