with c as (
    select count(*) as rows,
        count(distinct source_file_name) as files,
        (select count(*) from (select distinct city_id, dt from forecast_raw)) as slots,
        (select count(*) from (select distinct * exclude (source_file_name, source_file_ts, ingested_at, dag_run_id)
                               from forecast_raw)) as distinct_rows
    from forecast_raw
)
select rows, files, slots, rows - slots as reforecasts, rows - distinct_rows as identical from c
