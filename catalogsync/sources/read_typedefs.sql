SELECT def_pos, name, options, description FROM typedefs WHERE category = 'CLASSIFICATION'
