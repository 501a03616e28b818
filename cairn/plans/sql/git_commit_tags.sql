with c as (select * from git_commits qualify row_number() over (partition by repo_id, commit_id order by seq) = 1),
p as (select repo_id, coalesce(peeled_object_id, object_id) as cid, ref from git_refs
      where side = 'source' and starts_with(ref, 'refs/tags/')
      qualify row_number() over (partition by repo_id, coalesce(peeled_object_id, object_id) order by seq desc) = 1)
select c.repo_id, c.commit_id, c.comment, c.author.name as author, c.author.date as "date",
       coalesce(p.ref, 'not tagged') as tag
from c left join p on p.repo_id = c.repo_id and p.cid = c.commit_id
