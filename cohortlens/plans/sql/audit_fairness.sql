WITH RECURSIVE {{group_errors}}
SELECT * FROM group_errors
