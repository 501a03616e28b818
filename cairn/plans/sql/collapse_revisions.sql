with r as (select * from revisions qualify row_number() over (partition by collection, id, rev order by seq) = 1)
select collection, id, rev, work_item_type as revision_type,
       last_value(work_item_type) over (partition by collection, id order by rev
                                        rows between unbounded preceding and unbounded following) as final_type,
       rev = max(rev) over (partition by collection, id) as is_final
from r
