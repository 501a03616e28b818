with cur as (select * from work_items qualify row_number() over (partition by side, collection, id order by rev desc, seq) = 1),
f as (select side, collection, id, unnest(map_entries(fields)) as e from cur),
n as (select distinct side, collection, id,
             nullif(regexp_replace(coalesce(case when json_valid(e.value) then json_extract_string(e.value, '$.displayName') end, string_split(e.value, ' <')[1]), '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g'), '') as name
      from f where e.key in ('System.AssignedTo', 'System.ChangedBy', 'System.CreatedBy', 'Microsoft.VSTS.Common.ActivatedBy',
                             'Microsoft.VSTS.Common.ResolvedBy', 'Microsoft.VSTS.Common.ClosedBy'))
select name, count(*) as items,
       (select min(t.name) from n t where t.side = 'target' and lower(t.name) = lower(s.name)) as target_name
from n s where side = 'source' and name is not null group by name
