with cur as (
    select * from landed_files l
    where file_id = (select arg_max(file_id, (modified_at, file_id)) from landed_files x where x.path = l.path)
)
select path, file_name, etag, modified_at, size_bytes from cur
where starts_with(path, 'weather/flat/dt=' || strftime((select max(load_date) from landed_files), '%Y-%m-%d') || '/')
