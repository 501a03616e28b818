select changeset_id, path, regexp_replace(substr(path, length('$/Billing') + 1), '^/', '') as relative_path,
       change_type
from changes where collection = 'Core' and (path = '$/Billing' or starts_with(path, '$/Billing/'))
qualify row_number() over (partition by changeset_id, path order by seq) = 1
