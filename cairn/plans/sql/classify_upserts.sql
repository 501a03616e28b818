with n as (select path, changeset_id, change_type from changes
           where collection = 'Legacy' and starts_with(path, '$/Warehouse/')
           qualify row_number() over (partition by path order by changeset_id desc, seq) = 1),
t as (select distinct path from tfvc_items where side = 'target' and project = 'Warehouse' and valid_to is null)
select n.path, n.changeset_id as version, case when t.path is not null then 'edit' else 'add' end as change
from n left join t using (path) where n.change_type <> 'delete'
