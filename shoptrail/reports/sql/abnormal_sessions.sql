-- One-behavior sessions that are long and busy.
SELECT * FROM abnormal_sessions
