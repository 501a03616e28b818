with nodes as (select distinct collection, project, 'Area' as kind, unnest(area_paths) as path from projects where side = 'source'
      union select distinct collection, project, 'Iteration', unnest(iteration_paths) from projects where side = 'source')
select distinct kind, path,
       case when regexp_matches(path, '^Billing\\Platform\\Edge')
                 then regexp_replace(path, '^Billing\\Platform\\Edge', 'Billing Cloud\\Edge')
            when regexp_matches(path, '^Billing\\Support')
                 then regexp_replace(path, '^Billing\\Support', 'Billing Cloud\\Service Desk')
            when path = 'Billing' or starts_with(path, 'Billing\') then 'Billing Cloud' || substr(path, 8)
            else path end as target_path
from nodes where collection = 'Core' and project = 'Billing'
