-- Canonical branch of each requested run and whether the requested name is usable as given.
SELECT run_id, branch_name AS requested_name,
       'customer_update_' || strftime(batch_date, '%Y%m%d') AS branch,
       coalesce(regexp_full_match(branch_name, '[a-z0-9_]+')
                AND branch_name = 'customer_update_' || strftime(batch_date, '%Y%m%d'), false) AS valid_as_given
FROM run_requests
