with cur as (select * from work_items where side = 'source' qualify row_number() over (partition by side, collection, id order by rev desc, seq) = 1)
select collection, id, field, left(regexp_replace(value, '[^ -~\n\r\t]+', '', 'g'), 1000000) as value
from (select collection, id, unnest(map_keys(fields)) as field, unnest(map_values(fields)) as value from cur)
