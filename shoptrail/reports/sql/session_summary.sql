-- One row per session.
SELECT * FROM sessions
