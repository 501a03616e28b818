with cur as (select * from work_items where side = 'source' qualify row_number() over (partition by side, collection, id order by rev desc, seq) = 1),
sp as (select distinct project from projects where side = 'source'),
tp as (select * from projects where side = 'target' qualify row_number() over (partition by collection, project order by seq) = 1),
paired as (select project from sp where project in (select project from tp)),
used as (select project, collection, id, 'Area' as kind, fields['System.AreaPath'] as path from cur
         where project in (select project from paired)
         union all
         select project, collection, id, 'Iteration', fields['System.IterationPath'] from cur
         where project in (select project from paired)),
s as (select project, collection, id, kind, string_split(path, '\') as segs from used where path is not null),
needed as (select distinct project, collection, id, kind, array_to_string(segs[1:i], '\') as path
           from (select *, unnest(range(1, len(segs) + 1)) as i from s)),
have as (select project, 'Area' as kind, unnest(area_paths) as path from tp
         union all select project, 'Iteration', unnest(iteration_paths) from tp)
select project, kind, path, count(distinct (collection, id)) as items_using from needed n
where not exists (select 1 from have h where h.project = n.project and h.kind = n.kind and h.path = n.path)
group by all
