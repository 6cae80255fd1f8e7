gender, placement_training, extracurricular_activities, department
