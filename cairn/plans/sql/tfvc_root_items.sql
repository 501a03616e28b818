with b as (select collection, project, path as bp, branch_name from tfvc_items where side = 'source' and is_branch qualify row_number() over (partition by collection, path order by seq) = 1),
c as (select distinct collection, project, path from tfvc_items
      where side = 'source' and not coalesce(is_branch, false))
select c.collection, c.project, c.path, c.project || ' root' as label from c
where not exists (select 1 from b where b.collection = c.collection and b.project = c.project
                  and starts_with(c.path, b.bp))
