SELECT *, 'inserted' AS action FROM hosts ANTI JOIN stored_hosts USING (host_id)
UNION ALL
SELECT *, 'kept' FROM stored_hosts ANTI JOIN hosts USING (host_id)
UNION ALL
SELECT *, 'unchanged' FROM (FROM hosts INTERSECT FROM stored_hosts)
UNION ALL
SELECT *, 'updated'
FROM (FROM hosts EXCEPT FROM stored_hosts) SEMI JOIN stored_hosts USING (host_id)
