SELECT etl_name, max(loaded_until) AS loaded_until, count(*) AS commits,
       count(*) FILTER (WHERE loaded_until < (SELECT max(m2.loaded_until) FROM load_marks m2
                                              WHERE m2.etl_name = m.etl_name AND m2.committed_at < m.committed_at)) AS backward_commits,
       max(committed_at) AS last_commit
FROM load_marks m GROUP BY etl_name
