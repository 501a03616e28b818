with t as (select * from git_refs
           where side = 'source' and starts_with(ref, 'refs/tags/') and peeled_object_id is not null
           qualify row_number() over (partition by repo_id, ref order by seq) = 1),
c as (select * from git_commits qualify row_number() over (partition by repo_id, commit_id order by seq) = 1)
select t.repo_id, substr(t.ref, 11) as tag_name, t.object_id as tag_id, coalesce(t.tag_message, '') as message,
       t.peeled_object_id as commit_id, c.comment as commit_message,
       t.tagged_by.name as author, t.tagged_by.date as tagged_at
from t join c on c.repo_id = t.repo_id and c.commit_id = t.peeled_object_id
