with b as (select collection, project, path as bp, branch_name from tfvc_items where side = 'source' and is_branch qualify row_number() over (partition by collection, path order by seq) = 1),
i as (select distinct collection, project, path from tfvc_items where side = 'source')
select distinct i.collection, i.project, b.bp as branch_path, i.path
from i join b on i.collection = b.collection and i.project = b.project and starts_with(i.path, b.bp)
