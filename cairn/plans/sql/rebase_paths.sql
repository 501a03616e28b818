select distinct path, '$/Legacy ERP Archive' || replace(substr(path, length('$/Legacy ERP') + 1), '\', '/') as target_path
from changes where collection = 'Legacy' and (path = '$/Legacy ERP' or starts_with(path, '$/Legacy ERP/'))
