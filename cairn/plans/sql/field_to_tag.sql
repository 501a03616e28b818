with cur as (select * from work_items where side = 'source' qualify row_number() over (partition by side, collection, id order by rev desc, seq) = 1)
select collection, id, list_sort(list_distinct(list_filter(list_transform(string_split(coalesce(fields['System.Tags'], ''), ';'), lambda x: regexp_replace(x, '^[\s\x0b\x85\p{Z}]+|[\s\x0b\x85\p{Z}]+$', '', 'g')), lambda x: x <> '') || case when map_contains(fields, 'System.State') and fields['System.State'] <> '' then ['ScrumState:' || fields['System.State']] else [] end)) as tags
from cur
