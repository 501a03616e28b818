with src as (select distinct collection, project, path from tfvc_items where side = 'source'),
b as (select collection, project, path as bp, branch_name from tfvc_items where side = 'source' and is_branch qualify row_number() over (partition by collection, path order by seq) = 1),
inside as (select distinct s.collection, s.path, b.bp from src s
           join b on s.collection = b.collection and s.project = b.project and starts_with(s.path, b.bp))
select b.collection, b.project, b.bp as branch, coalesce(nullif(b.branch_name, ''), b.bp) as branch_name,
       (select count(distinct i.path) from inside i where i.collection = b.collection and i.bp = b.bp) as item_count
from b
union all
select p.collection, p.project, p.project || ' root', p.project || ' root',
       (select count(distinct s.path) from src s where s.collection = p.collection and s.project = p.project
        and not exists (select 1 from inside i where i.collection = s.collection and i.path = s.path))
from (select distinct collection, project from src) p
