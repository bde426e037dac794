with days as (
    select cast(ingested_at as date) as day, max(ingested_at) as snapshot_at
    from forecast_raw where ingested_at is not null group by 1
), states as (
    select city_id, day, city_name, city_population from (
        select city_id, cast(ingested_at as date) as day, trim(city_name) as city_name, city_population,
            row_number() over (partition by city_id, cast(ingested_at as date)
                order by ingested_at desc, dt desc nulls last, source_file_name desc nulls last,
                         trim(city_name) desc nulls last, city_population desc nulls last) as pick
        from forecast_raw where city_id is not null and ingested_at is not null)
    where pick = 1
), timed as (
    select s.*, d.snapshot_at,
        lag(s.city_name) over w as prev_name, lag(s.city_population) over w as prev_pop,
        row_number() over w as n
    from states s join days d using (day)
    window w as (partition by city_id order by d.snapshot_at)
), starts as (
    select * from timed
    where n = 1 or prev_name is distinct from city_name or prev_pop is distinct from city_population
)
select city_id, city_name, city_population, snapshot_at as valid_from,
    lead(snapshot_at) over (partition by city_id order by snapshot_at) as valid_to
from starts
