with cur as (select * from work_items where side = 'source' qualify row_number() over (partition by side, collection, id order by rev desc, seq) = 1),
m as (select * from cur where fields['System.WorkItemType'] = 'Bug' and fields['Microsoft.VSTS.Common.Priority'] = '1')
select collection, id, 'Custom.Severity' as field, '1 - Critical' as value from m
union all select collection, id, 'System.Tags', 'hot' from m
