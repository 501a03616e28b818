with c as (select * from changes where collection = 'Legacy' and starts_with(path, '$/Legacy ERP/')),
n as (select path, changeset_id from c qualify row_number() over (partition by path order by changeset_id desc, seq) = 1),
d as (select path, min(changeset_id) as version from c where change_type = 'delete' group by path),
k0 as (select * from n where path not in (select path from d)),
k as (select * from k0 a where not exists (select 1 from k0 b where starts_with(b.path, a.path || '/'))),
tr as (select * from tfvc_items where side = 'target' and project = 'Legacy ERP'),
up as (select path, changeset_id as version,
              case when exists (select 1 from tr where tr.path = k.path and tr.valid_to is null) then 'edit' else 'add' end as change
       from k),
del as (select path, version, 'delete' as change from d
        where exists (select 1 from tr where tr.path = d.path and tr.valid_from <= d.version
                      and (tr.valid_to is null or d.version < tr.valid_to)))
select path, '$/Legacy ERP' || replace(substr(path, length('$/Legacy ERP') + 1), '\', '/') as target_path, version, change
from (select * from up union all select * from del)
