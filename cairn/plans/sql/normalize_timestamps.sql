with r as (select * from work_items qualify row_number() over (partition by side, collection, id, rev order by seq) = 1),
e as (select side, collection, id, rev, unnest(map_keys(fields)) as field, unnest(map_values(fields)) as value from r),
p as (select *, case when regexp_matches(value, '^\d{4}-\d{2}-\d{2}T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}:\d{2})$') then try_cast(value as timestamptz) end as parsed from e
      where field in ('System.CreatedDate', 'System.ChangedDate', 'Microsoft.VSTS.Common.ClosedDate'))
select side, collection, id, rev, field, value, parsed, strftime(timezone('UTC', parsed), '%Y-%m-%d %H:%M:%S') as rendered
from p
