with cur as (select * from work_items where side = 'source' qualify row_number() over (partition by side, collection, id order by rev desc, seq) = 1)
select collection, id, fields['System.WorkItemType'] as source_type, case fields['System.WorkItemType'] when 'Product Backlog Item' then 'User Story' when 'Impediment' then 'Issue' else fields['System.WorkItemType'] end as target_type
from cur
