-- Reads a table of links (a, b), which the statement that uses it supplies.
-- Every node must link to itself.
WITH RECURSIVE both_ways AS (
    SELECT a, b FROM links UNION SELECT b, a FROM links
), reached(stop_id, root) AS (
    SELECT a, a FROM both_ways GROUP BY a HAVING a = min(b)
    UNION
    SELECT b, root FROM reached JOIN both_ways ON a = stop_id WHERE root < b
)
SELECT stop_id, min(root) AS root FROM reached GROUP BY stop_id
