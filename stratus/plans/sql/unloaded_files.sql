with cur as (
    select * from landed_files l
    where file_id = (select arg_max(file_id, (modified_at, file_id)) from landed_files x where x.path = l.path)
)
select path, file_name, load_date, etag from cur c
where not exists (
    select 1 from load_history h
    where h.status = 'LOADED' and h.file_name = c.file_name and h.etag = c.etag and h.last_modified = c.modified_at)
