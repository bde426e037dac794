with p as (
    select source_file, loaded_at, payload,
        case when payload is null or not json_valid(payload) then null else json_type(payload::json) end as t
    from forecast_payloads
), e as (
    select source_file, loaded_at,
        case when t = 'ARRAY' then json_extract(payload::json, '$[*]') else [payload::json] end as els
    from p where t is not null
), x as (
    select source_file, loaded_at, unnest(els) as el, unnest(range(len(els))) as element from e
)
select source_file, loaded_at, cast(element as bigint) as element,
    case when regexp_full_match(json_extract_string(el, '$.city.id'), '\s*[+-]?\d+\s*')
         then cast(trim(json_extract_string(el, '$.city.id')) as bigint)
         when regexp_full_match(json_extract_string(el, '$.city.id'), '\s*[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?\s*')
         then cast(round_even(cast(json_extract_string(el, '$.city.id') as double), 0) as bigint) end as city_id,
    case when json_type(json_extract(el, '$.list')) = 'ARRAY' then json_array_length(json_extract(el, '$.list')) end as slots
from x where json_type(el) = 'OBJECT'
