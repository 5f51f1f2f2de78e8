-- The typed readings table R.
SELECT * FROM r
