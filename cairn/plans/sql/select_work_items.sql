with cur as (select * from work_items where side = 'source' qualify row_number() over (partition by side, collection, id order by rev desc, seq) = 1)
select collection, id, fields['System.WorkItemType'] as type from cur
where project = 'Billing' and fields['System.WorkItemType'] in ('Bug', 'Task', 'Product Backlog Item')
  and fields['System.WorkItemType'] not in ('Test Case')
  and (fields['Microsoft.VSTS.Common.ClosedDate'] is null or fields['Microsoft.VSTS.Common.ClosedDate'] = '')
