with cur as (select * from work_items where side = 'source' qualify row_number() over (partition by side, collection, id order by rev desc, seq) = 1)
select collection, id, fields['System.State'] as source_value, case when map_contains(fields, 'System.State') then case fields['System.State'] when 'To Do' then 'New' when 'In Progress' then 'Active' when 'Done' then 'Closed' when 'Removed' then 'Removed' else 'New' end end as value
from cur
