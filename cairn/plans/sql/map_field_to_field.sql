with cur as (select * from work_items where side = 'source' qualify row_number() over (partition by side, collection, id order by rev desc, seq) = 1)
select collection, id, case when map_contains(fields, 'Microsoft.VSTS.Common.Priority') then fields['Microsoft.VSTS.Common.Priority'] else '4' end as value
from cur
