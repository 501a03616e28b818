with s as (select * from repos where side = 'source' qualify row_number() over (partition by repo_id order by seq) = 1),
t as (select * from repos where side = 'target' qualify row_number() over (partition by repo_id order by seq) = 1),
pairs as (select s.repo_id as sid, t.repo_id as tid from s join t on s.project = t.project and s.repo = t.repo),
sr as (select repo_id, ref, object_id from git_refs where side = 'source'
       qualify row_number() over (partition by repo_id, ref order by seq) = 1),
tr as (select repo_id, ref, object_id from git_refs where side = 'target'
       qualify row_number() over (partition by repo_id, ref order by seq) = 1),
a as (select sid, tid, ref, object_id as so from pairs join sr on sr.repo_id = sid),
b as (select sid, tid, ref, object_id as tobj from pairs join tr on tr.repo_id = tid)
select coalesce(a.sid, b.sid) as source_repo_id, coalesce(a.tid, b.tid) as target_repo_id,
       coalesce(a.ref, b.ref) as ref, a.so as source_object_id, b.tobj as target_object_id,
       case when b.tobj is null then 'create' when a.so is null then 'delete'
            when a.so <> b.tobj then 'update' else 'unchanged' end as action
from a full outer join b on a.sid = b.sid and a.tid = b.tid and a.ref = b.ref
