with recursive c as (select collection, changeset_id, path, arg_min(change_type, seq) as change_type from changes
           where change_type <> 'delete, source rename' group by all),
r as (select collection, source_path, changeset_id, arg_min(path, seq) as path from tfvc_renames group by all),
walk as (select collection, changeset_id, path, path as at_path, changeset_id as at_set, 0::bigint as moves from c
         union all
         select w.collection, w.changeset_id, w.path, r.path, r.changeset_id, w.moves + 1
         from walk w join r on r.collection = w.collection and r.source_path = w.at_path and r.changeset_id > w.at_set
           and not exists (select 1 from r x where x.collection = r.collection and x.source_path = r.source_path
                           and x.changeset_id > w.at_set and x.changeset_id < r.changeset_id)),
done as (select collection, changeset_id, path, arg_max(at_path, moves) as current_path, max(moves) as moves from walk group by all)
select collection, changeset_id, path, change_type, current_path, moves,
       row_number() over (partition by collection, current_path order by changeset_id, path) as step
from done join c using (collection, changeset_id, path)
