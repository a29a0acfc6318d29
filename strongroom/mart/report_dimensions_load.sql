SELECT dimension, member, id FROM new_members
