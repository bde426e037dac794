select load_date,
    count(*) filter (where status = 'LOADED') as files_loaded,
    coalesce(sum(rows_loaded) filter (where status = 'LOADED'), 0) as rows_loaded,
    coalesce(sum(rows_parsed) filter (where status = 'LOADED'), 0) as rows_parsed,
    coalesce(sum(errors_seen), 0) as errors_seen
from load_history group by load_date
