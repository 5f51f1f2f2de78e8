-- After all rows are streamed, the stored readings equal R over the whole input.
SELECT * FROM r
