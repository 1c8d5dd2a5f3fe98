SELECT * FROM ${clean_visits} WHERE inspection_date >= DATE '2015-01-01' AND score IS NOT NULL
