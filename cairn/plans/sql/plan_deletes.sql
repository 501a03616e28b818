with t as (select collection, path, min(changeset_id) as version from changes where change_type = 'delete' group by all)
select collection, path, version,
       case when exists (select 1 from tfvc_items r where r.side = 'target' and r.path = t.path
                         and r.valid_from <= t.version and (r.valid_to is null or t.version < r.valid_to))
            then 'delete' else 'skipped' end as outcome
from t
