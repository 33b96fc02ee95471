SELECT sub_category, lines, revenue, profit FROM deep_discount_cost WHERE level = 'sub_category'
