with cur as (select * from work_items where side = 'source' qualify row_number() over (partition by side, collection, id order by rev desc, seq) = 1),
e as (select collection, id, unnest(map_keys(fields)) as field, unnest(map_values(fields)) as value from cur),
n as (select *, coalesce(case when json_valid(value) then json_extract_string(value, '$.displayName') end,
                         case when strpos(value, ' <') > 0 then substr(value, 1, strpos(value, ' <') - 1) else value end) as name
      from e where field in ('System.AssignedTo', 'System.CreatedBy', 'System.ChangedBy',
                             'Microsoft.VSTS.Common.ActivatedBy', 'Microsoft.VSTS.Common.ResolvedBy',
                             'Microsoft.VSTS.Common.ClosedBy'))
select collection, id, field, case when regexp_matches(name, '^[A-M]') then name || ' (migrated)' else value end as value
from n
