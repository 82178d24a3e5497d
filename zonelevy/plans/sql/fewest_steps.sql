-- Every pid that each pid reaches along the steps, breadth first.
WITH RECURSIVE walks(pid, target, n) USING KEY (pid, target) AS (
    SELECT DISTINCT pid, related_pid, 1 FROM steps
    UNION ALL
    SELECT DISTINCT w.pid, s.related_pid, w.n + 1
    FROM walks w JOIN steps s ON s.pid = w.target
    ANTI JOIN recurring.walks known ON known.pid = w.pid AND known.target = s.related_pid
)
SELECT * FROM walks
