select 'sheet' as kind, path as source, left(regexp_replace(path, '[\\/*?:\[\]]', '', 'g'), 31) as label
from (select distinct path from tfvc_items where side = 'source' and is_branch)
union all
select 'reference', name, case when starts_with(lower(c), 'system') then 'custom_' || c else c end
from (select distinct name, regexp_replace(name, '[^A-Za-z0-9_]', '', 'g') as c from processes)
