with cur as (select collection, id, fields as f, fields['System.WorkItemType'] as type, fields['System.State'] as state,
                    nullif(fields['Microsoft.VSTS.Common.BacklogPriority'], '') as prio,
                    case when fields['System.WorkItemType'] = 'Product Backlog Item' then nullif(fields['Microsoft.VSTS.Scheduling.Effort'], '') end as effort
             from work_items where side = 'source' qualify row_number() over (partition by collection, id order by rev desc, seq) = 1),
tags as (select collection, id, unnest(string_split(concat_ws(';', f['System.Tags'], 'OriginalState:' || nullif(state, ''),
                'BV:' || nullif(f['Microsoft.VSTS.Common.BusinessValue'], '')), ';')) as tag from cur),
trimmed as (select distinct collection, id, regexp_replace(tag, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g') as tag from tags)
select collection, id, field, value from (
  select collection, id, unnest(map_keys(f)) as field, unnest(map_values(f)) as value, type, prio, effort from cur)
where field not in ('System.Tags', 'System.State') and not (field = 'Microsoft.VSTS.Common.StackRank' and prio is not null)
  and not (field = 'Microsoft.VSTS.Scheduling.StoryPoints' and effort is not null)
union all
select collection, id, 'System.State', case when type in ('Product Backlog Item', 'Bug', 'Task') then
    case when state in ('Approved', 'To Do') then 'New' when state in ('Committed', 'In Progress') then 'Active'
         when state = 'Done' then 'Closed' else state end else state end from cur where state is not null
union all select collection, id, 'Microsoft.VSTS.Common.StackRank', prio from cur where prio is not null
union all select collection, id, 'Microsoft.VSTS.Scheduling.StoryPoints', effort from cur where effort is not null
union all select collection, id, 'System.Tags', string_agg(tag, '; ' order by tag) from trimmed where tag <> '' group by all
