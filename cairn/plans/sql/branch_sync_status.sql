with s as (select * from repos where side = 'source' qualify row_number() over (partition by repo_id order by seq) = 1),
t as (select * from repos where side = 'target' qualify row_number() over (partition by repo_id order by seq) = 1),
pairs as (select s.repo_id as sid, t.repo_id as tid from s join t on s.project = t.project and s.repo = t.repo),
sh as (select repo_id, substr(ref, 12) as branch, object_id from git_refs where side = 'source' and starts_with(ref, 'refs/heads/')
       qualify row_number() over (partition by repo_id, ref order by seq) = 1),
th as (select repo_id, substr(ref, 12) as branch, object_id from git_refs where side = 'target' and starts_with(ref, 'refs/heads/')
       qualify row_number() over (partition by repo_id, ref order by seq) = 1),
a as (select sid, tid, branch, object_id as source_head from pairs join sh on sh.repo_id = sid),
b as (select sid, tid, branch, object_id as target_head from pairs join th on th.repo_id = tid),
both_ as (select coalesce(a.sid, b.sid) as sid, coalesce(a.tid, b.tid) as tid, coalesce(a.branch, b.branch) as branch,
                 a.source_head, b.target_head
          from a full outer join b on a.sid = b.sid and a.tid = b.tid and a.branch = b.branch),
listed as (select repo_id, branch, commit_id, seq from git_commits
           qualify row_number() over (partition by repo_id, branch, commit_id order by seq) = 1),
x as (select both_.*, l.seq as tseq,
             (select count(distinct l2.commit_id) from listed l2 where l2.repo_id = both_.sid and l2.branch = both_.branch
              and l2.seq < l.seq) as newer
      from both_ left join listed l on l.repo_id = both_.sid and l.branch = both_.branch and l.commit_id = both_.target_head
      qualify row_number() over (partition by both_.sid, both_.tid, both_.branch order by l.seq nulls last) = 1),
y as (select *, case when target_head is null then 'missing_in_target' when source_head is null then 'extra_in_target'
                     when source_head = target_head then 'in_sync' when tseq is not null then 'behind'
                     else 'unknown_commit' end as status from x)
select sid as source_repo_id, tid as target_repo_id, branch, source_head, target_head, status,
       cast(case when status = 'in_sync' then 0 when status = 'behind' then coalesce(newer, 0) end as bigint) as commits_behind
from y
