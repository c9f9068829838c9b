SELECT * FROM ${served_model_info}
