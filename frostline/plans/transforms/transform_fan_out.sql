SELECT * FROM ${line_branches}
