SELECT * FROM billing_export WHERE starts_with(source_table, 'billing_export_resource_v1_')
