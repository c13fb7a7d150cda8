-- With the given rules table the result is the governance view.
SELECT * FROM {{cost_by_project_and_env}} AS v
