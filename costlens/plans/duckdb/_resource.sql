-- Rows of the resource-level export family.
SELECT * FROM {{_items}} AS i WHERE is_resource
