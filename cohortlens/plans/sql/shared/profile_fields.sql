{{numeric_fields}}, {{category_fields}}
