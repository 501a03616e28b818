with nodes as (select distinct collection, project, 'Area' as kind, unnest(area_paths) as path from projects where side = 'source'
      union select distinct collection, project, 'Iteration', unnest(iteration_paths) from projects where side = 'source')
select collection, project, kind, path from nodes
where regexp_full_match(path, '.*Platform.*') or regexp_full_match(path, '.*Release 2024.*')
